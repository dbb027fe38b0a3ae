"""Given names by which people are recognised, with the gender that they mostly tell.

Names that are more often places, months or other words, such as Paris, May
or Will, are left out.
"""

from __future__ import annotations

FEMALE = """
Abigail Ada Adela Adele Adriana Agata Agnes Agnieszka Aicha Aisha Akiko Alana Alba Alejandra Aleksandra Alessandra Alessia
Alexandra Alexis Alice Alicia Alina Alison Allison Alma Alyssa Amal Amalia Amanda Amber Amelia Amelie Amina Amira Amy Ana
Anastasia Andrea Angela Angelica Angelina Anita Anja Anjali Anke Ann Anna Annabelle Anne Annette Annika Antje Antonia Anya Aoife
Ariana Arlene Ashley Asma Astrid Aurelie Aurora Ava Ayesha Aylin Ayse Barbara Beate Beatrice Beatriz Becky Belinda Bernadette
Bertha Beth Bethany Betty Beverly Bianca Birgit Bonnie Brenda Brianna Bridget Brigitte Britta Brittany Brooke Camila Camilla
Camille Candice Carina Carla Carly Carmen Carol Carole Carolina Caroline Carolyn Carrie Cassandra Catalina Caterina Catherine
Cathy Cecile Cecilia Celeste Celia Celine Chantal Charlotte Chelsea Cheryl Chiara Chloe Christa Christina Christine Cindy Claire
Clara Clarissa Claudia Colleen Concepcion Connie Consuelo Cora Corinne Courtney Cristina Cynthia Dagmar Daniela Danielle Daphne
Darlene Dawn Deborah Debra Deepa Deepika Delphine Denise Diana Diane Dina Dolores Donna Dora Doreen Doris Dorothy Ebony Edith
Edna Eileen Elaine Eleanor Elena Eleonora Elif Elina Elisa Elisabeth Elise Eliza Elizabeth Ella Ellen Eloise Elsa Elvira Emilia
Emilie Emily Emine Emma Erica Erika Erin Esmeralda Esperanza Estelle Esther Eugenia Eva Eve Evelyn Ewa Fatima Fatma Federica
Felicia Fernanda Fiona Flora Frances Francesca Francine Franziska Frida Frieda Gabriela Gabriele Gabrielle Gail Gemma Genevieve
Georgina Geraldine Gertrude Gina Giovanna Gisela Giulia Gloria Grace Greta Gretchen Guadalupe Gudrun Gwen Hana Hanna Hannah
Harriet Hatice Heather Heidi Heike Helen Helena Helene Helga Hilary Hilda Hiroko Holly Ida Ilse Imani Imran Ines Inge Ingeborg
Ingrid Inna Irene Irina Iris Irma Isabel Isabella Isabelle Ivana Ivy Jacqueline Jade Jamila Jana Jane Janet Janice Janina
Jasmine Jean Jeanette Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joanna Joanne Jocelyn Johanna Josefina Josephine Joyce Juana
Juanita Judith Judy Julia Juliana Julie Juliet Julieta Juliette Justine Justyna Jutta Jyoti Kaitlyn Kamala Karen Karin Karina
Karla Karolina Katarina Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katja Katrin Katrina Kavita Kayla Keiko
Kelly Kelsey Kerstin Khadija Kim Kimberly Kirsten Krista Kristen Kristin Kristina Krystyna Kumiko Kylie Lakshmi Lara Latoya
Laura Lauren Lea Leah Leila Lena Leonie Leonor Leslie Leticia Lidia Liesel Lieselotte Lila Lilian Lillian Lily Lina Linda Lisa
Livia Liz Lola Lorena Loretta Lori Lorraine Lotte Louise Luana Lucia Lucie Lucille Lucy Ludmila Luisa Luise Luna Lydia Lynn
Mabel Madeleine Madeline Madison Magdalena Maja Malgorzata Malika Manuela Mara Marcela Marcia Margaret Margarita Margaux Margot
Marguerite Maria Mariam Mariana Marianne Maribel Marie Marilyn Marina Marion Marisa Marisol Marissa Marjorie Marlene Marta
Martha Martina Mary Maryam Mathilde Matilda Maureen Maya Megan Meghan Melanie Melinda Melissa Mercedes Meredith Mia Michaela
Michele Michelle Michiko Mildred Milena Mina Mira Miranda Mireille Miriam Molly Mona Monica Monika Monique Montserrat Muriel
Myriam Nadia Nadine Nancy Naomi Natalia Natalie Natasha Neha Nelly Ngozi Nichole Nicole Nicoletta Nina Noemi Nora Noriko Norma
Nour Octavia Odette Oksana Olena Olga Olive Olivia Pamela Paola Patrice Patricia Patty Paula Paulina Pauline Penelope Petra
Phoebe Phyllis Pilar Polly Pooja Priscilla Priya Priyanka Rachael Rachel Rafaela Ramona Raquel Rebecca Regina Renata Renate
Renee Rhonda Rita Roberta Robin Rocio Rosa Rosalie Rosalind Rosario Rosemarie Rosemary Roxanne Ruth Sabine Sabrina Sally Salma
Samantha Samira Sandra Sandrine Sangita Sanjana Sara Sarah Saskia Selena Selma Serena Shannon Sharon Sheila Shelby Sherry
Shirley Shreya Sigrid Silke Silvia Simone Siobhan Sofie Sonia Sonja Sophie Soraya Stacey Stacy Stefanie Stella Stephanie Sue
Summaya Sunita Susan Susana Susanna Susanne Suzanne Svenja Svetlana Swati Sylvia Sylvie Tamara Tammy Tanja Tanya Tara Tatiana
Teresa Teresita Tessa Thelma Theresa Therese Tiffany Tina Tomoko Toni Tracey Tracy Trinity Trudy Ulrike Ursula Uta Ute Valentina
Valeria Valerie Vanessa Vera Verena Veronica Veronika Veronique Vicky Viktoria Vivian Viviana Viviane Wanda Wendy Wilhelmina
Wilma Ximena Yasmin Yasmine Yoko Yolanda Yuki Yulia Yvette Yvonne Zainab Zara Zeynep Zoe Zofia Zuzana
Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Василиса Вера Вероника Виктория Галина
Дарья Диана Евгения Евдокия Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кира Клавдия Кристина Ксения Лариса Лидия
Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса Римма Светлана София Софья Таисия Тамара Татьяна
Ульяна Эльвира Юлия Яна
Άννα Όλγα Αγγελική Αικατερίνη Αλεξάνδρα Αναστασία Βασιλική Βικτώρια Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ευγενία Ζωή
Θεοδώρα Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Μαρίνα Μαργαρίτα Νίκη Ξένια Παναγιώτα Παρασκευή Σοφία Σταυρούλα Φωτεινή Χριστίνα
Χρυσούλα
"""

MALE = """
Aaron Abdul Abdullah Abel Abraham Adam Adolfo Adrian Adriano Ahmad Ahmed Ajay Akira Alain Alan Albert Alberto Aldo Alec
Alejandro Aleksander Alessandro Alex Alexander Alexandre Alexei Alfonso Alfred Alfredo Ali Allan Allen Alonso Alvaro Alvin
Amadou Amir Amit Anand Anders Andre Andreas Andrei Andres Andrew Andrzej Andy Angelo Anil Ansel Anselm Anthony Antoine Anton
Antonin Antonio Archie Arjun Armand Armando Arnaud Arnold Arthur Arturo Ashok Axel Barry Bart Bartosz Bastian Ben Benedict
Benjamin Benoit Bernard Bernardo Bernd Bernhard Bertrand Bilal Bjorn Bob Bogdan Boris Brad Bradley Brandon Brendan Brent Brett
Brian Bruce Bruno Bryan Burkhard Caleb Callum Calvin Cameron Carl Carlo Carlos Carsten Cedric Cesar Charles Charlie Chris
Christoph Christophe Christopher Claude Claudio Claus Clemens Clement Cody Colin Connor Conrad Corey Cornelius Craig Cristian
Curtis Cyril Damian Damien Dan Daniel Danilo Danny Dario Darren Darryl Dave David Dean Deepak Denis Dennis Derek Detlef Devin
Didier Diego Dieter Dietmar Dietrich Dimitri Dirk Dominic Dominik Dominique Don Donald Douglas Duncan Dustin Dwayne Dylan
Eberhard Eddie Edgar Edmund Eduardo Edward Edwin Egon Elias Elijah Elliot Elmar Emanuel Emeka Emil Emilio Emmanuel Enrico
Enrique Eric Erich Erik Ernest Ernesto Ernst Erwin Esteban Ethan Etienne Eugene Eugenio Evan Fabian Fabien Fabio Fabrice Farid
Federico Felipe Felix Ferdinand Fernando Filip Filippo Finn Florian Francesco Francis Francisco Francois Frank Franz Fred
Frederic Frederick Fridolin Friedrich Fritz Gabriel Gareth Gary Gaston Gavin Geoffrey Georg George Georges Gerald Gerard Gerardo
Gerhard Gernot Gert Giacomo Gianluca Gilbert Gilles Giorgio Giovanni Giuseppe Glenn Gonzalo Gordon Gottfried Graham Greg Gregor
Gregory Grzegorz Guido Guillaume Guillermo Gunther Gustav Gustavo Guy Hamid Hamza Hannes Hans Harald Harold Harry Hartmut Harvey
Hasan Hassan Hector Heinrich Heinz Helmut Henri Henrik Henry Herbert Heriberto Hermann Hernan Hiroshi Holger Horst Howard Hubert
Hugh Hugo Humberto Hussein Ian Ibrahim Ignacio Igor Ingo Isaac Isaiah Ismael Ismail Ivan Jack Jackson Jacob Jacques Jaime Jake
Jakob Jakub Jamal James Jamie Jan Jared Jason Jasper Javier Jay Jeff Jeffrey Jens Jeremiah Jeremy Jerome Jerry Jesse Jesus Jim
Jimmy Joachim Joao Joaquin Joe Joel Joerg Johan Johann Johannes John Johnny Jonas Jonathan Jorge Jose Josef Joseph Joshua Juan
Juergen Jules Julian Julien Julio Julius Justin Kai Kamal Karim Karl Karsten Kaspar Keith Ken Kenji Kenneth Kenta Kevin Khalid
Kiran Klaus Konrad Konstantin Krishna Krzysztof Kurt Kwame Kyle Larry Lars Laszlo Laurent Lawrence Lee Leif Leo Leon Leonard
Leonardo Leopold Leroy Levi Lewis Liam Lionel Logan Lorenzo Lothar Louis Luc Luca Lucas Ludovic Ludwig Luigi Luis Lukas Luke
Lutz Maciej Mahmoud Malcolm Malik Manfred Manoj Manuel Marc Marcel Marcello Marcelo Marco Marcos Marcus Marek Mario Mariusz Mark
Markus Martin Marvin Massimo Mateo Mathias Mathieu Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian
Mehmet Melvin Michael Michal Micheal Michel Miguel Miguelangel Mike Mikhail Milan Milos Miroslav Mitchell Mohamed Mohammad
Mohammed Mohan Moritz Muhammad Mustafa Naoki Nathan Nathaniel Neil Nelson Nicholas Nick Nicolas Nigel Nikhil Niklas Nikolai Nils
Noah Noel Norbert Norman Octavio Olaf Ole Oleg Oliver Olivier Omar Orlando Oscar Oskar Osman Oswald Otto Owen Pablo Paolo Pascal
Pascual Patricio Patrick Paul Paulo Pavel Pedro Per Peter Philip Philipp Philippe Phillip Piero Pierre Pietro Piotr Prakash
Quentin Rafael Rahul Rainer Raj Rajesh Ralf Ralph Ramesh Ramon Randall Randy Raphael Rashid Raul Ravi Ray Raymond Reinhard
Reinhold Remy Renato Rene Ricardo Riccardo Richard Rick Robert Roberto Rodney Rodolfo Rodrigo Roger Rohan Rohit Roland Rolf
Roman Ron Ronald Ronny Rory Ross Roy Ruben Rudolf Rudy Rupert Russell Ryan Salvador Salvatore Sam Samir Samuel Sandeep Sanjay
Saul Scott Sean Sebastian Sebastien Serge Sergei Sergio Seth Shane Shaun Shawn Sidney Siegfried Simon Stan Stanislav Stanley
Stefan Stefano Steffen Stephan Stephane Stephen Steve Steven Stewart Stuart Sunil Suresh Sven Takashi Takeshi Tariq Ted Terrence
Terry Theo Theodor Theodore Thibault Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomas Tomasz Tommy Tony Torsten Travis
Trevor Tristan Tyler Udo Ulrich Umberto Uwe Valentin Vicente Victor Vijay Vikram Viktor Vincent Vincenzo Vinod Vivek Vladimir
Volker Walter Warren Wayne Werner Wesley Wilfried Wilhelm Willi William Willie Winfried Wojciech Wolfgang Xavier Yannick Yasin
Yosef Youssef Yuri Yusuf Yves Zachary Zoltan
Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артем Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий
Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Захар Иван Игорь
Илья Кирилл Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Петр Пётр Роман Руслан Семен Семён Сергей
Станислав Степан Тимофей Тимур Федор Филипп Фёдор Эдуард Юрий Яков Ярослав
Άγγελος Αθανάσιος Αλέξανδρος Αναστάσιος Ανδρέας Αντώνης Απόστολος Βασίλης Γεώργιος Γιάννης Γιώργος Γρηγόρης Δημήτρης Δημήτριος
Ευάγγελος Ηλίας Θανάσης Θεόδωρος Θωμάς Ιωάννης Κωνσταντίνος Κώστας Λεωνίδας Μάριος Μανώλης Μιχάλης Νίκος Νικόλαος Πέτρος
Παναγιώτης Παύλος Σπύρος Στέφανος Σταύρος Σωτήρης Χρήστος
"""

GENDERS = {name: "male" for name in MALE.split()} | {name: "female" for name in FEMALE.split()}
